WITH RECURSIVE contacts AS (
    SELECT DISTINCT customer_id, unnest([if(is_valid_phone, phone, NULL), if(is_valid_email, email, NULL)]) AS contact
    FROM ${typed_rows}
    WHERE customer_id != ''
), links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there FROM contacts a JOIN contacts b USING (contact)
), reached (customer_id, other) AS (
    SELECT customer_id, customer_id FROM contacts
    UNION
    SELECT customer_id, there FROM reached JOIN links ON other = here
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
