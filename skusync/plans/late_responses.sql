SELECT DISTINCT r.response_id, r.run_id, r.phase, CAST(floor(epoch_us(r.received_at - s.ended_at) / 60000000) AS BIGINT) AS minutes_late FROM pim_responses r JOIN sync_runs s ON r.run_id = s.run_id WHERE r.received_at > s.ended_at
