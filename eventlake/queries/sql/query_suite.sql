SELECT query_name, label, cnt FROM workload_answers
