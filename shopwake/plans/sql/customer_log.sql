-- The customer log without its copies, with times in UTC.
SELECT DISTINCT * EXCLUDE (__op, __source_ts_ms) REPLACE (
        timezone('UTC', arrived_at) AS arrived_at,
        timezone('UTC', created_at) AS created_at,
        timezone('UTC', updated_at) AS updated_at),
    __op AS op, __source_ts_ms AS source_ts_ms, coalesce(__op = 'd', false) AS deleted
FROM customer_changes
