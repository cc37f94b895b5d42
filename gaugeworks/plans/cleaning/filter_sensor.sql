SELECT * FROM dated WHERE contains(sensor, 'PRECIPITACI')
