('DOUBLE', 'BIGINT', 'UBIGINT')
