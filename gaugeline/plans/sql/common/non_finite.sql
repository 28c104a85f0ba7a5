('NaN', 'Infinity', '-Infinity')
