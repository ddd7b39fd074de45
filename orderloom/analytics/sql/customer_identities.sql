WITH RECURSIVE contacts AS (
    SELECT customer_id, email AS contact
    FROM current_events
    WHERE regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+[.][a-z]{2,}')
    UNION
    SELECT customer_id, phone FROM current_events WHERE length(phone) = 10
),
links AS (
    SELECT DISTINCT one.customer_id AS here, other.customer_id AS there
    FROM contacts AS one
    JOIN contacts AS other ON other.contact = one.contact AND other.customer_id <> one.customer_id
),
reachable AS (
    SELECT customer_id, customer_id AS reached FROM current_events WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, there FROM reachable JOIN links ON here = reached
)
SELECT customer_id, min(reached) AS identity_id, count(*) AS identity_size FROM reachable GROUP BY ALL
