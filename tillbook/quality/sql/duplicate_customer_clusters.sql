WITH RECURSIVE named AS (
    SELECT customer_id, birth_date,
           lower(trim(first_name, ' ')) || ' ' || lower(trim(last_name, ' ')) AS name,
           [name[:i - 1] || name[i + 1:] FOR i IN range(1, length(name) + 1)] AS shortened
    FROM dim_customers
    WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
), links AS (
    SELECT a.customer_id, b.customer_id AS other_id
    FROM named a JOIN named b USING (birth_date)
    WHERE list_contains(a.shortened, b.name) OR list_contains(b.shortened, a.name)
       OR list_bool_or([a.shortened[i] = b.shortened[i] FOR i IN range(1, length(a.name) + 1)])
), reachable AS (
    SELECT customer_id, customer_id AS other_id FROM dim_customers
    UNION
    SELECT reachable.customer_id, links.other_id
    FROM reachable JOIN links ON links.customer_id = reachable.other_id
)
SELECT customer_id, min(other_id) AS master_customer_id, count(*) AS cluster_size
FROM reachable
GROUP BY ALL
