-- The sums per key of every sound job, with each key's shard and place.
WITH latest AS (
    SELECT job_name, setting, nullif(last(setting_value ORDER BY setting_id), '') AS text
    FROM job_settings GROUP BY job_name, setting
),
listings AS (
    SELECT job_name,
           unnest(string_split(max(text) FILTER (setting = 'mapred.input.dir'), ',')) AS input_path,
           rtrim(max(text) FILTER (setting = 'mapred.output.dir'), '/') || '/' AS output,
           coalesce(max(text) FILTER (setting = 'mapred.reduce.tasks'), '1') AS shards,
           max(text) FILTER (setting = 'mapred.sort.disable') IS DISTINCT FROM 'true' AS sorted
    FROM latest GROUP BY job_name
),
sound AS (
    SELECT * FROM listings
    QUALIFY bool_and(
        output IS NOT NULL AND shards SIMILAR TO '0*[1-9][0-9]{0,3}'
        AND input_path IN (SELECT input_path FROM text_pairs)
        AND NOT starts_with(output, input_path || '/')
        AND NOT starts_with(input_path || '/', output)
    ) OVER (PARTITION BY job_name)
),
sums AS (
    SELECT job_name, sorted, k, sum(v)::BIGINT AS total, coalesce(list_reduce(
        list_transform(regexp_extract_all(hex(k), '..'), lambda pair: ('0x' || pair)::BIGINT),
        lambda state, byte: (state * 31 + if(byte > 127, byte - 256, byte)) & 2147483647,
        1::BIGINT
    ) % try_cast(shards AS INT), 0)::INT AS shard
    FROM sound JOIN text_pairs USING (input_path) GROUP BY job_name, sorted, shards, k
)
SELECT job_name, k, total, shard, CASE WHEN sorted THEN
    row_number() OVER (PARTITION BY job_name, shard ORDER BY k NULLS FIRST)
END AS pos
FROM sums
