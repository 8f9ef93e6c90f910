-- uses: operating_points
SELECT * EXCLUDE (tuned, threshold) FROM operating_points WHERE NOT tuned
