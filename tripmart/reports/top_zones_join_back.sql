-- Trips per day type of the named zones among the ten busiest of January 2019.
-- uses: reports/top_trip_zones
-- uses: reports/zone_day_type_counts
SELECT pu_zone, overall_total_trips, is_weekend, total_trips
FROM top_trip_zones JOIN zone_day_type_counts USING (pu_zone, overall_total_trips)
