SELECT *, bought - returned AS sum_a FROM {{fill_zero}}
