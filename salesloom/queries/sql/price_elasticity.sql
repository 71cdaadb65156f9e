SELECT country, sub_category, count(*) AS n_rows, regr_slope(y, x) AS elasticity,
       sqrt(regr_syy(y, x) * (1 - regr_r2(y, x)) / (count(*) - 2) / regr_sxx(y, x))
           AS elasticity_se,
       regr_r2(y, x) AS r2
FROM (SELECT *, ln(unit_price) AS x, ln(quantity) AS y
      FROM clean WHERE quantity > 0 AND unit_price > 0)
GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT unit_price) >= 2
