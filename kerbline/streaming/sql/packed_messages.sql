-- The rows of `messages`, with their list of text fields written as a message value.
SELECT topic, msg_key,
       array_to_string([
           CASE WHEN field IS NULL THEN ''
                WHEN field = '' OR regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '\"') || '"'
                ELSE field END
           FOR field IN [trim(raw, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) FOR raw IN fields]
       ], ',') AS msg_value
FROM messages
