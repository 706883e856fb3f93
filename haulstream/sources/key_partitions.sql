-- For each msg_key of the view keyed_rows: its CRC-32, worked out bit by bit, and that modulo 12.
SELECT msg_key, xor(list_reduce(
           flatten([[(CAST('0x' || byte AS BIGINT) >> place) & 1 FOR place IN range(8)]
                    FOR byte IN regexp_extract_all(hex(encode(msg_key)), '..')]),
           lambda crc, next_bit: xor(crc >> 1, xor(crc & 1, next_bit) * 3988292384),
           4294967295), 4294967295) AS checksum, CAST(checksum % 12 AS INTEGER) AS msg_partition
FROM (SELECT DISTINCT msg_key FROM keyed_rows)
