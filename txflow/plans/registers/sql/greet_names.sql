SELECT employee_name, 'Hello, ' || coalesce(employee_name, 'null') || '!' AS greeting
FROM employees
