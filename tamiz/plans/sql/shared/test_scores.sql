-- uses: apply_threshold
SELECT * FROM apply_threshold WHERE split = 'test'
