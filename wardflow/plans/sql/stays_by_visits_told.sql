SELECT coalesce(frequency_record, 0) AS visits, count(*) AS stays FROM admission GROUP BY ALL
