-- Every order once, with the days between its date and its export.
SELECT DISTINCT *, (loaded_at::DATE - order_date)::INT AS delay_days
FROM shop_orders
