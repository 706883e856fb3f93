-- uses: all_messages
SELECT topic, msg_key, count(*) AS message_count, CAST(count(DISTINCT msg_partition) AS INTEGER) AS partition_count,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM all_messages AS other
           WHERE (other.topic, other.msg_key, other.msg_partition) = (this.topic, this.msg_key, this.msg_partition)
             AND other.msg_offset < this.msg_offset AND other.msg_time > this.msg_time)) AS out_of_order
FROM (SELECT DISTINCT * FROM all_messages WHERE msg_key IS NOT NULL) AS this
GROUP BY topic, msg_key
HAVING partition_count > 1 OR out_of_order > 0
