SELECT * EXCLUDE (failures),
       100 * failures / total_readings AS error_rate,
       100 * missing_values / total_readings AS missing_rate,
       100 * out_of_range_values / total_readings AS out_of_range_rate,
       total_readings + failures AS seen_readings,
       100 * failures / seen_readings AS reject_share
FROM (SELECT *, invalid_readings + missing_values + out_of_range_values AS failures FROM ${stream_quality})
WHERE total_readings > 0
