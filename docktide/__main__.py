from docktide.cli import main

main()
