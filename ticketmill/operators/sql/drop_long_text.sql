SELECT * EXCLUDE (initial_message, agent_first_reply) FROM tickets
