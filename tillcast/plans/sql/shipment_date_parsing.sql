-- Every parcel with parsed dates, and flags for text that is no date.
WITH parcels AS (
    SELECT *,
        CASE WHEN regexp_full_match(ship_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(ship_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS shipped,
        CASE WHEN regexp_full_match(delivery_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(delivery_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS delivered
    FROM shipments
)
SELECT order_id, shipped AS ship_date, delivered AS delivery_date, shipping_fee,
    parcels.ship_date IS NOT NULL AND shipped IS NULL AS bad_ship_date,
    parcels.delivery_date IS NOT NULL AND delivered IS NULL AS bad_delivery_date
FROM parcels
