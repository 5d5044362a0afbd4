SELECT file_name, line_no, reason, if(reason = 'bad_value', misfit, NULL)::INTEGER AS field_no, line_text
FROM $checked_file_lines
WHERE reason IS NOT NULL
