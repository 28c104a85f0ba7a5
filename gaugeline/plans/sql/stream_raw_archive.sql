SELECT $record_columns, $arrival_folder AS folder FROM $decoded_broker
