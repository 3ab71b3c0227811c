-- uses: delivered_fields
SELECT file_name, line_no, header_position, field_text FROM delivered_fields
