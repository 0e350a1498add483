SELECT sensor_type, month, row_count FROM ${load_monthly_partitions}
