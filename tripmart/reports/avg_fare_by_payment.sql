-- Mean fare per payment type in February 2025.
-- uses: operators/labelled_trips
SELECT payment_type, avg(fare) AS avg_fare
FROM labelled_trips
WHERE year = 2025 AND month = 2
GROUP BY payment_type
