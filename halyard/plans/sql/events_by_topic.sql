SELECT topic, count(*) AS events FROM {{audit}} a GROUP BY topic
