-- Every name compared with every other.
WITH names AS (
    SELECT trim(regexp_replace(lower(customer_name), '[^\pL\pM\pN]+', ' ', 'g')) AS name_key,
           count(*) AS customers, min(customer_id) AS first_customer_id
    FROM dim_customer GROUP BY 1 HAVING name_key <> ''
), sets AS (
    SELECT *, list_distinct([name_key[i:i + 2] FOR i IN range(1, greatest(length(name_key) - 1, 2))]) AS grams
    FROM names
), links AS (
    SELECT own.name_key, other.name_key AS other_key, other.customers AS other_customers,
           len(list_intersect(own.grams, other.grams)) / len(list_distinct(own.grams || other.grams)) AS similarity
    FROM sets AS own JOIN sets AS other ON own.name_key <> other.name_key
    WHERE similarity >= 0.75
)
SELECT name_key, customers, first_customer_id, count(other_key) AS similar_names,
       ifnull(sum(other_customers), 0)::BIGINT AS similar_customers,
       first(other_key ORDER BY similarity DESC, other_key) AS best_match, max(similarity) AS best_similarity
FROM names LEFT JOIN links USING (name_key)
GROUP BY name_key, customers, first_customer_id
HAVING customers > 1 OR similar_names > 0
