CASE WHEN isfinite(resolution_time_hours) AND resolution_time_hours > 0 THEN resolution_time_hours END
