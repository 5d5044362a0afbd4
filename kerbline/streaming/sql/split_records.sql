-- Records with their key as text and the unquoted fields of their value. Both must be valid UTF-8.
SELECT *, decode(msg_key) AS key_text,
       [
           nullif(if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field), '')
           FOR field IN regexp_extract_all(decode(msg_value) || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
       ] AS fields,
       [try_strptime(field, '%Y-%m-%dT%H:%M:%S.%gZ') AT TIME ZONE 'UTC' FOR field IN fields] AS times,
       [TRY_CAST(if(regexp_full_match(field, '[-+]?\d+'), field, NULL) AS BIGINT) FOR field IN fields] AS integers
FROM ride_messages
