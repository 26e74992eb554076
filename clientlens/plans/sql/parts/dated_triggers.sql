-- Trigger rows with the UTC day on which they fired.
SELECT *, make_timestamp(epoch_us(triggered_at))::DATE AS trigger_day
FROM trigger_data
