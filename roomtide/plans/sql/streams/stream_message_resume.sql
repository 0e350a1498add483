SELECT if(received_at < TIMESTAMP '2025-02-27', 1, 2) AS run_no, topic, partition_no,
       count(DISTINCT offset_no) AS messages, min(offset_no) AS first_offset, max(offset_no) + 1 AS next_offset,
       next_offset - first_offset - messages AS skipped_offsets
FROM broker_messages
GROUP BY run_no, topic, partition_no
