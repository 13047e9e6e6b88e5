-- uses: source_snapshot
SELECT table_name, n_rows, count(*) AS n_columns, sum(n_nulls)::BIGINT AS n_nulls FROM source_snapshot GROUP BY ALL
