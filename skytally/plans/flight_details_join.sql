SELECT feed_seq, id, d.* EXCLUDE (id) FROM flight_feed JOIN {{ newest_answers }} d USING (id)
