"""Which tenant-written expressions may run.  All of them are made up for the tests."""

import pytest

from larder.functions.transforms import refusal
from larder.plans.inputs import source_schema
from tests.helpers import sap
from tests.test_conform import _silver

GOOD = ["upper(trim(LGORT))", "cast(LABST as int)", "LABST * 2 - coalesce(EINME, 0)", "trim(both ' ' from LGORT)", "labst::string",
        "case when LABST between 1 and 9 then 'few' when LGORT like 'w%' then LGORT || '!' end", "lpad(MATNR, 18, '0')",
        "regexp_replace(MATNR, '^0+', '')", "split(MATNR, '-')[0]", "concat(r'\\', LGORT, ' reflect from (select')", "LGORT -- as sent",
        "to_timestamp(DLINL, 'yyyy-MM-dd HH:mm:ssX')", "extract(year from to_date(DLINL))", "if(LABST is null, 'none', LABST)"]

BAD = ["reflect('java.lang.Math', 'abs', 1)", "ReFlect('java.lang.Math', 'abs', 1)", "`reflect`('java.lang.Math', 'abs', 1)",
       "concat(r'\\', reflect('java.lang.Math', 'abs', 1), r'\\')", "system.builtin.reflect('java.lang.Math', 'abs', 1)",
       "java_method('java.lang.Math', 'abs', 1)", "try_reflect('java.lang.Math', 'abs', 1)", "identifier('reflect')('java.lang.Math', 'abs', 1)",
       "upper(reflect/**/('java.lang.Math', 'abs', 1))", "count(LGORT)", "max(LABST) filter (where true)", "explode(array(1, 2))",
       "row_number() over (order by LABST)", "sum(LABST) over ()", "(select 1)", "LABST in (select 1)", "exists(select 1)", "rand()", "uuid()",
       "raise_error('stop')", "assert_true(LABST > 0)", "input_file_name()", "current_user", "no_such_field", "no_such_function(LABST)", "array(LABST)",
       "repeat(LGORT, 1000000000)", "lpad(LGORT, 1000000000, ' ')", "lpad(LGORT, '1000000000', ' ')", "lpad(LGORT, LABST, ' ')",
       "regexp_replace(LGORT, MATNR, '')", "LGORT rlike MATNR", "regexp_replace(LGORT, '(', '')", "split(LGORT", "LGORT as x", "", "LGORT) or (1 = 1",
       "date_format(DLINL, 'not a format')", "*", "upper(distinct LGORT)", "window(DLINL, '1 day').start"]


@pytest.mark.parametrize("transform", GOOD)
def test_expressions_over_a_row_are_allowed(spark, transform):
    assert refusal(spark, transform, source_schema("sap_erp")) is None


@pytest.mark.parametrize("transform", BAD)
def test_all_else_is_refused(spark, transform):
    assert refusal(spark, transform, source_schema("sap_erp"))


def test_a_refused_transform_gives_null_for_its_own_field_only(spark):
    transforms = {("sap_erp", "DLINL"): "explode(array(1, 2))", ("sap_erp", "EINME"): "count(LGORT)", ("sap_erp", "LGORT"): "lower(LGORT) -- comment"}
    row = _silver(spark, [sap(wh="WH1")], transforms=transforms).first()
    assert (row.warehouse_code, row.last_counted, row.reserved_qty, row.quantity) == ("wh1", None, None, row.quantity)
    assert row.quantity is not None
