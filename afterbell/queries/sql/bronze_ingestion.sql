-- uses: stream_bronze_ingest
SELECT table_name, batch_id, count(*) AS batch_rows, sum(count(*)) OVER (PARTITION BY table_name)::BIGINT AS total_rows
FROM stream_bronze_ingest
GROUP BY table_name, batch_id
