SELECT 'node' AS kind, 'region' AS type, count(*) AS count FROM region WHERE r_regionkey IS NOT NULL
UNION ALL SELECT 'node', 'nation', count(*) FROM nation WHERE n_nationkey IS NOT NULL
UNION ALL SELECT 'node', 'customer', count(*) FROM customer WHERE c_custkey IS NOT NULL
UNION ALL SELECT 'node', 'order', count(*) FROM orders WHERE o_orderkey IS NOT NULL
UNION ALL SELECT 'edge', 'region_nation', count(*) FROM nation WHERE n_regionkey IS NOT NULL AND n_nationkey IS NOT NULL
UNION ALL SELECT 'edge', 'nation_customer', count(*) FROM customer WHERE c_nationkey IS NOT NULL AND c_custkey IS NOT NULL
UNION ALL SELECT 'edge', 'customer_order', count(*) FROM orders WHERE o_custkey IS NOT NULL AND o_orderkey IS NOT NULL
UNION ALL SELECT 'dangling', 'region_nation', count(*) FROM nation
  WHERE n_regionkey IS NOT NULL AND n_nationkey IS NOT NULL AND n_regionkey NOT IN (SELECT r_regionkey FROM region WHERE r_regionkey IS NOT NULL)
UNION ALL SELECT 'dangling', 'nation_customer', count(*) FROM customer
  WHERE c_nationkey IS NOT NULL AND c_custkey IS NOT NULL AND c_nationkey NOT IN (SELECT n_nationkey FROM nation WHERE n_nationkey IS NOT NULL)
UNION ALL SELECT 'dangling', 'customer_order', count(*) FROM orders
  WHERE o_custkey IS NOT NULL AND o_orderkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM customer WHERE c_custkey IS NOT NULL)
