-- Each channel's share of total net sales, in percent.
WITH c AS (SELECT canal, sum(monto_neto) AS net FROM stg_ventas GROUP BY canal),
     t AS (SELECT sum(net) AS total FROM c)
SELECT c.canal, CAST(round(c.net, 2) AS DECIMAL(38,2)) AS ventas_netas,
       CAST(CASE WHEN c.net IS NULL OR t.total IS NULL OR t.total = 0 THEN NULL
            ELSE (CASE WHEN (c.net < 0) <> (t.total < 0) THEN -1 ELSE 1 END)
                 * ((2 * abs(CAST(c.net * 100 AS HUGEINT)) * 1000 + abs(CAST(t.total * 100 AS HUGEINT)))
                    // (2 * abs(CAST(t.total * 100 AS HUGEINT)))) / 10.0 END AS DECIMAL(38,1)) AS participacion_pct
FROM c, t
