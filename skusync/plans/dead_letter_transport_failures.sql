SELECT DISTINCT response_id, run_id, phase, batch_no, received_at, transport_error FROM pim_responses WHERE transport_error IS NOT NULL
