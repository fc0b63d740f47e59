-- Every pair of a charge and a refund of the same ride and amount.
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       charge.total_amount AS amount, charge.source_file AS charge_file,
       refund.source_file AS refund_file
FROM trips AS charge
JOIN trips AS refund
    USING (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)
WHERE charge.total_amount > 0 AND refund.total_amount = -charge.total_amount
