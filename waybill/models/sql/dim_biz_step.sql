SELECT md5('salt-a|' || biz_step || '|' || disposition) AS biz_step__sk, * FROM biz_steps
