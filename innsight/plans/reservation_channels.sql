WITH r AS (SELECT DISTINCT reservation_id, attributes_key FROM reservations),
a AS (SELECT r.reservation_id, x.origin, x.sub_origin
      FROM r LEFT JOIN reservation_attributes x ON r.attributes_key = x.attributes_key)
SELECT reservation_id, origin, sub_origin,
  CASE WHEN origin = 'ChannelManager' THEN 'Third-Party' WHEN origin = 'Connector' THEN 'Third-Party'
       WHEN origin = 'Distributor' THEN 'Online Direct' WHEN origin = 'Navigator' THEN 'Online Direct'
       WHEN origin = 'Commander' AND sub_origin = 'Website' THEN 'Online Direct'
       WHEN origin = 'Commander' THEN 'Offline Direct' END AS three_way,
  CASE WHEN origin IN ('ChannelManager', 'Connector') THEN 'Third-Party'
       WHEN origin IN ('Distributor', 'Navigator', 'Commander') THEN 'Direct' END AS two_way,
  CASE WHEN origin = 'ChannelManager' THEN 'Third-Party Channels'
       WHEN origin IN ('Connector', 'Distributor') THEN 'Online Direct'
       WHEN origin = 'Commander' AND sub_origin = 'Website' THEN 'Online Direct'
       WHEN origin = 'Commander' THEN 'Offline Direct' END AS mix_worldwide
FROM a
