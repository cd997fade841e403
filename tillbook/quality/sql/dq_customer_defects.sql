SELECT * FROM (
    SELECT customer_id,
           unnest([
               if(trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> '', NULL, 'missing_name'),
               if(birth_date < DATE '1906-04-01' OR birth_date > DATE '2026-04-01',
                  'implausible_birth_date', NULL),
               if(join_date < birth_date, 'joined_before_birth', NULL),
               if(birth_date BETWEEN '2008-04-02' AND '2026-04-01', 'minor', NULL)
           ]) AS defect
    FROM dim_customers
)
WHERE defect IS NOT NULL
