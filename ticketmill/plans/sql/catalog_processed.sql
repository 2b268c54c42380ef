SELECT * FROM {{processed}}
