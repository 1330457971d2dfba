-- instants: cart_time, search_time
WITH once AS (
    SELECT * FROM timed
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
      AND abs(epoch_us(event_time) - epoch_us(broker_time)) <= 4 * 86400000000
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_time, "partition", "offset") = 1
)
SELECT c.event_id AS cart_event_id, c.user_id, c.event_time AS cart_time, c.item_category, c.price,
       s.event_id AS search_event_id, s.event_time AS search_time, s.search_query
FROM once c JOIN once s ON s.user_id = c.user_id AND s.event_type = 'search'
     AND s.event_time < c.event_time AND s.event_time >= c.event_time - INTERVAL 30 MINUTE
WHERE c.event_type = 'add_to_cart'
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY s.event_time DESC, s.event_id DESC) = 1
