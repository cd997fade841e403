-- uses: customer_360
SELECT * FROM customer_360
QUALIFY total_outflows * count(*) OVER () > sum(total_outflows) OVER ()
