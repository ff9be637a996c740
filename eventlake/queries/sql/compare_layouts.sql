SELECT unnest(['plain', 'monthly', 'clustered', 'range_skipping', 'time_chunks']) AS layout,
       query_name, label, cnt
FROM workload_answers
