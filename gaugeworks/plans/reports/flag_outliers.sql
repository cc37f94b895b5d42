SELECT * EXCLUDE (year, month, day, hour) FROM flagged
