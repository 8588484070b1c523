SELECT machine_failure, class_rows, n / (classes * class_rows) AS balanced_weight,
       if(machine_failure = 1, (n - class_rows) / class_rows, 1) AS boost_weight,
       if(machine_failure = 1, boost_weight / 2, 1) AS half_boost_weight
FROM (SELECT machine_failure, count(*) AS class_rows, sum(count(*)) OVER () AS n, count(*) OVER () AS classes
      FROM reading_features
      WHERE complete AND machine_failure IN (0, 1)
      GROUP BY machine_failure)
