SELECT count(*) AS cnt FROM push
