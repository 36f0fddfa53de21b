SELECT run_id,
       count(*) FILTER (WHERE outcome = 'ingested') AS ingested,
       count(*) FILTER (WHERE outcome = 'failed') AS failed,
       count(*) FILTER (WHERE outcome = 'started') AS unfinished,
       max(finished_at) AS last_finished_at
FROM ingest_ledger GROUP BY run_id
