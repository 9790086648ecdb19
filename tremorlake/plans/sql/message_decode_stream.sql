SELECT partition_id, msg_offset, region, year, magnitude FROM messages
