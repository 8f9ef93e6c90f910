-- uses: stratified_split
SELECT
    *, sum(n) OVER () / (2 * n) AS weight,
    sum(n * (1 - label)) OVER () / nullif(sum(n * label) OVER (), 0) AS positive_weight
FROM (SELECT cancer AS label, count(*) AS n FROM stratified_split WHERE split = 'train' GROUP BY ALL)
