WITH region_map(country, region) AS (@REGION_MAP@),
members AS (
    SELECT y.year, p.property_id, p.country, p.hotel_class, unnest([COALESCE(m.region, 'Other'), 'Global']) AS region
    FROM properties p
    CROSS JOIN (VALUES (2024), (2025), (2026)) y(year)
    LEFT JOIN region_map m ON p.country = m.country
    WHERE p.is_deleted = false AND p.subscription_state = 'Enabled' AND p.created_at::DATE < make_date(y.year, 1, 1)
      AND (p.go_live_date IS NULL OR p.go_live_date <= make_date(y.year, 1, 1) - 90)
),
cells AS (
    SELECT m.region, m.year, COALESCE(m.country, '<none>') AS country, COALESCE(m.hotel_class, '<none>') AS class,
           COUNT(DISTINCT r.property_id) AS n, SUM(COALESCE(r.revenue_base, 0))::DOUBLE AS rev,
           SUM(r.rooms_occupied)::DOUBLE AS occ, SUM(r.rooms_available)::DOUBLE AS avail
    FROM room_days r JOIN members m ON m.property_id = r.property_id AND m.year = year(r.stay_date)
    WHERE r.rooms_occupied > 0 AND r.rooms_available > 0 AND month(r.stay_date) * 100 + day(r.stay_date) <= 601
    GROUP BY ALL
),
totals AS (
    SELECT region, year, SUM(n) AS n, SUM(rev) AS rev, SUM(avail) AS avail FROM cells GROUP BY region, year HAVING SUM(n) >= 5
),
pairs AS (
    SELECT COALESCE(a.region, b.region) AS region, COALESCE(a.year, b.year + 1) AS year,
           a.avail AS av0, b.avail AS av1,
           COALESCE(a.occ / a.avail, b.occ / b.avail) AS o0, COALESCE(b.occ / b.avail, a.occ / a.avail) AS o1,
           COALESCE(a.rev / a.occ, b.rev / b.occ) AS a0, COALESCE(b.rev / b.occ, a.rev / a.occ) AS a1
    FROM cells a
    FULL JOIN cells b ON a.region = b.region AND a.country = b.country AND a.class = b.class AND b.year = a.year - 1
),
shares AS (
    SELECT p.*, COALESCE(av0 / t.avail, 0) AS w0, COALESCE(av1 / u.avail, 0) AS w1,
           t.rev / t.avail AS revpar, u.rev / u.avail AS prior_revpar
    FROM pairs p
    JOIN totals t ON t.region = p.region AND t.year = p.year
    JOIN totals u ON u.region = p.region AND u.year = p.year - 1
)
SELECT region, year::INTEGER AS year, ANY_VALUE(prior_revpar) AS prior_revpar, ANY_VALUE(revpar) AS revpar,
       SUM((w0 + w1) / 2 * (o0 + o1) / 2 * (a0 - a1)) AS price_effect,
       SUM((w0 + w1) / 2 * (o0 - o1) * (a0 + a1) / 2) AS occupancy_effect,
       SUM((w0 - w1) * (o0 * a0 + o1 * a1) / 2) AS mix_effect
FROM shares GROUP BY region, year
