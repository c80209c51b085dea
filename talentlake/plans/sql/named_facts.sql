-- Every stored fact with the smallest name of each of its ids.
SELECT *,
       (SELECT min(member_name) FROM warehouse_members
        WHERE dimension = 'company' AND member_id = company_id) AS company,
       (SELECT min(member_name) FROM warehouse_members
        WHERE dimension = 'location' AND member_id = location_id) AS location,
       (SELECT min(member_name) FROM warehouse_members
        WHERE dimension = 'source' AND member_id = source_id) AS source,
       (SELECT min(member_name) FROM warehouse_members
        WHERE dimension = 'category' AND member_id = category_id) AS category
FROM warehouse_jobs
