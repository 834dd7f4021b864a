-- Exact discrete quartiles (value at rank ceil(p*n)) of each metric, NULL customer included.
cuts AS (
  SELECT quantile_disc(days, [0.25, 0.5, 0.75]) AS rq,
         quantile_disc(frequency, [0.25, 0.5, 0.75]) AS fq,
         quantile_disc(CAST(total AS DOUBLE), [0.25, 0.5, 0.75]) AS mq
  FROM metrics
)
