SELECT row_number() OVER (ORDER BY salary DESC NULLS LAST, employee_name NULLS LAST, age NULLS LAST)
    AS place, employee_name, age, salary
FROM employees
