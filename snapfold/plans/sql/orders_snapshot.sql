SELECT o_custkey, o_orderpriority, o_orderkey, o_orderdate::DATE AS order_date, o_orderstatus,
  o_totalprice, c_name, c_mktsegment
FROM orders JOIN customer ON o_custkey = c_custkey
QUALIFY row_number() OVER (
  PARTITION BY o_custkey, o_orderpriority ORDER BY order_date DESC NULLS LAST, o_orderkey DESC
) = 1
