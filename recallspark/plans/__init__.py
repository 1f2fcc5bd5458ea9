"""Jobs: functions of (spark, folder) that read landed tables and return results."""
