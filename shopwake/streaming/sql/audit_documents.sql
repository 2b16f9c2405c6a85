-- The findings for sound outputs.
SELECT output_name, document_count AS equal_count, 0::BIGINT AS different_count, 0::BIGINT AS missing_count,
    0::BIGINT AS surplus_count
FROM {{run_all_jobs}}
