SELECT c.column_name, c.position, c.data_type, (SELECT count(*) FROM clean) AS rows
FROM (VALUES
  ('claim_id', 1, 'bigint'), ('line_no', 2, 'int'), ('month', 3, 'date'),
  ('service_category', 4, 'string'), ('claim_specialty', 5, 'string'),
  ('payer', 6, 'string'), ('paid_amount', 7, 'decimal(18,2)'),
  ('received_at', 8, 'timestamp'), ('source_file', 9, 'string')
) AS c(column_name, position, data_type)
