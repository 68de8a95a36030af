WITH stays AS (
    SELECT 'behaviour_annual' AS report, 'All' AS channel, year, avg_los, avg_group_size, avg_lead_time
    FROM @SQL:behaviour_annual@
    UNION ALL
    SELECT 'channel_behaviour', channel, year, avg_los, avg_group_size, avg_lead_time FROM @SQL:channel_behaviour@
),
cancels AS (
    SELECT 'cancellation_stats' AS report, 'All' AS channel, year, cancel_rate, avg_cancel_window
    FROM @SQL:cancellation_stats@
    UNION ALL
    SELECT 'cancellation_by_channel', channel, year, cancel_rate, avg_cancel_window FROM @SQL:cancellation_by_channel@
),
long AS (
    SELECT report, channel, year, unnest(['avg_los', 'avg_group_size', 'avg_lead_time']) AS metric,
           unnest([avg_los, avg_group_size, avg_lead_time]::DOUBLE[]) AS value FROM stays
    UNION ALL
    SELECT report, channel, year, unnest(['cancel_rate', 'avg_cancel_window']),
           unnest([cancel_rate, avg_cancel_window]::DOUBLE[]) FROM cancels
    UNION ALL
    SELECT 'channel_adr', channel, year, 'adr', adr::DOUBLE FROM @SQL:channel_adr@
)
SELECT a.report, a.channel, a.year, a.metric, a.value, a.value - b.value AS change
FROM long a
LEFT JOIN long b ON a.report = b.report AND a.channel = b.channel AND a.metric = b.metric AND b.year = a.year - 1
