SELECT * FROM clean LEFT JOIN bands USING (sensor)
