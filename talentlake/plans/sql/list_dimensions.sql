SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY member_name, member_id) AS list_position,
       member_id, member_name
FROM warehouse_members
