SELECT customer_id, count(*) AS listings, count(customer_type) AS typed_listings
FROM raw_customers
GROUP BY 1
