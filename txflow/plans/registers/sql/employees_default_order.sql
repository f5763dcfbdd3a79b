SELECT row_number() OVER (ORDER BY employee_name NULLS LAST, age NULLS LAST, salary NULLS LAST)
    AS place, employee_name, age, salary
FROM employees
