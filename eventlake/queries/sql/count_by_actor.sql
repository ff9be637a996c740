SELECT count(*) FILTER (actor_login = 'zuvreliq') AS cnt FROM push
